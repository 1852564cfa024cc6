import os
from pathlib import Path

import pytest

from ledgerline.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        app_name="ledgerline-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def tables_dirs():
    """The smallest stored tables, plus the copy with NULLs, repeated rows and repeated keys when present."""
    root = Path(data_dir())
    dirs = [str(root / "sf0.001")]
    if (root / "odd").exists():
        dirs.append(str(root / "odd"))
    return dirs


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(tables_dir: str):
        con = duckdb.connect()
        for name in ("provinces", "towns", "customers", "articles", "invoices", "invoice_lines", "line_changes",
                     "invoice_changes", "load_script_lines"):
            con.execute(f"create view {name} as select * from read_parquet('{tables_dir}/{name}.parquet')")
        return con

    return connect
