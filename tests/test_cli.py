"""The command line runs the batch job, prints the figures and clears the store."""

from __future__ import annotations

import os
import tempfile

from platewise.__main__ import main
from platewise.sources import item_store
from tests.conftest import tables_dir


def test_cli_round_trip(spark, capsys):
    store = os.path.join(tempfile.mkdtemp(prefix="platewise-cli-"), "items")
    assert main(["estimate", "--tables", tables_dir("sf0.001"), "--store", store]) == 0
    assert "stored" in capsys.readouterr().out
    assert item_store.read_items(spark, store).count() > 0
    assert main(["dashboard", "--store", store, "--model", "best_1"]) == 0
    assert "total_calories_text" in capsys.readouterr().out
    assert main(["clear", "--store", store]) == 0
    assert item_store.read_items(spark, store).count() == 0
