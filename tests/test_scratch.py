"""Tests for scratch directory cleanup on process exit."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlsplit

import pytest

MATERIALIZE_ROW_SCRIPT = """
import sys
from tellerlake.session import build_session
from tellerlake.sources.scratch import materialize

spark = build_session("local[1]", {"spark.checkpoint.dir": folder for folder in sys.argv[1:]})
print(materialize(spark.range(1), "row").inputFiles()[0])
"""


@pytest.mark.parametrize("is_named", [False, True], ids=["private", "named"])
def test_scratch_dir_is_removed_on_exit_unless_explicitly_configured(
    tmp_path, is_named
):
    command = [
        sys.executable,
        "-c",
        MATERIALIZE_ROW_SCRIPT,
        *([str(tmp_path)] if is_named else []),
    ]
    isolated_env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], env=isolated_env, text=True, timeout=300
    )
    scratch_file = Path(urlsplit(stdout.splitlines()[-1]).path)
    assert scratch_file.suffix == ".parquet" and scratch_file.exists() == is_named
