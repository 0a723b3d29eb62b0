import os

import duckdb
import pytest

from scorelane.session import local_session

TABLES = ["model_specs", "holidays", "sensor_readings", "landed_files", "landed_lines", "loan_applications",
          "score_requests", "credit_records", "prediction_log"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("scorelane-tests", cores=4, shuffle_partitions=4,
                            checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    return con
