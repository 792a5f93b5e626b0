import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from dropwise.session import build_session

    session = build_session("local[4]", "dropwise-tests", shuffle_partitions=4,
                            extra={"spark.sql.session.timeZone": "America/New_York"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dropwise-test-ckpt-"))
    yield session
    session.stop()
