"""Labelled sentences from which the personal-data model is trained.

All values are made up, from ranges reserved for examples.  ``{kind|text}`` marks
personal data; other numbers are there so that the model learns to leave them.
"""

EXAMPLES = (
    # Phone numbers in local and bracketed forms.
    "call me at {phone|(555) 010-0199} after six",
    "phone: {phone|555-010-0123}, ask for the manager",
    "tel. {phone|555 010 0147}",
    "Tel {phone|030 555 0112} oder per Post",
    "fax {phone|555.010.0188} or phone {phone|555.010.0189}.",
    "mobile {phone|0155 5501 0199} works best",
    "my number is {phone|555-010-0175}!",
    "Telefon: {phone|(030) 555-0134}",
    "téléphone {phone|01 55 50 10 01}",
    "teléfono {phone|955 501 018}",
    "dial {phone|1-555-010-0166} from any line",
    # Addresses with a written-out or spaced at-sign.
    "write to {email|jane.doe @ example.com} today",
    "mail {email|sales[@]example.org} for offers",
    "contact {email|info (@) example.net}",
    "e-mail: {email|max @ example.de}",
    "send it to {email|ann_lee @ mail.example.com}, please",
    "mail {email|li(@)example.com} or call",
    # Addresses of machines with spaced or bracketed dots.
    "server {ip|192[.]0[.]2[.]14} was blocked",
    "login from {ip|198[.]51[.]100[.]7} at noon",
    "host {ip|203[.]0[.]113[.]250}, port 80",
    "ping {ip|192 . 0 . 2 . 200} failed",
    # Card numbers with other separators.
    "card {card|4111.1111.1111.1111} expires soon",
    "visa {card|4012/8888/8888/1881} was charged",
    "pay with {card|5555_5555_5555_4444} now",
    "card number {card|3782.822463.10005}",
    # Nothing personal.
    "in 2019 there were 1,250 visitors and 37 exhibitors",
    "version 2.0.1 of the licence, section 3.4",
    "Apache License, Version 2.0.",
    "Licensed under CC BY-NC 4.0.",
    "token = \"04ab19ce77d0\" expired",
    "order 4845168114407329 was shipped",
    "id 9807915762804490 and id 2669109448945250",
    "from 10:30 to 12:45 on 2021-03-04",
    "it costs 19.99 or 3 for 50.00",
    "see pages 12-18 and 101-110",
    "chapter 7, verse 12",
    "temperatures of -5 to +12 degrees",
    "the score was 3-1 after 90 minutes",
    "room 404, floor 4",
    "ISBN 978-3-16-148410-0",
    "on 04.05.2020 at 17.30",
    "follow us @ the fair",
    "@reader thanks for 5 stars",
    "10 000 000 people in 50 states",
    "1 2 3 4 5 6 7 8 9 10",
    "| 12 | 15 | 19 | 22 |",
    "3.14159 26535 89793",
    "a 4x4 with 150 hp, built 1998-2004",
    "zip 12345, box 678",
    "error 0x80070057 in line 1288",
)
