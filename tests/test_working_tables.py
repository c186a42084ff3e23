"""Tests for temporary table cleanup in the shared checkpoint directory."""

import subprocess
import sys
from pathlib import Path

PROGRAM = """
import os, sys
from wardledger.session import CHECKPOINT_DIR, build_session, spool

spark = build_session("spooling", {"spark.master": "local[1]", CHECKPOINT_DIR: sys.argv[1]})
assert len(spool(spark.range(5), "numbers").collect()) == 5
assert sum(name.startswith("wardledger-numbers") for name in os.listdir(sys.argv[1])) == 2
"""


def test_application_removes_only_its_own_temp_tables_on_exit(tmp_path):
    other_app_dir = tmp_path / "wardledger-numbers-of-another-program"
    other_app_dir.mkdir()
    # The JVM inherits the captured stdout and stderr, so this also waits for it to exit.
    result = subprocess.run(
        [sys.executable, "-c", PROGRAM, str(tmp_path)],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert list(tmp_path.glob("wardledger-*")) == [other_app_dir]
