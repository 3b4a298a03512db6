"""The command line runs the publishing jobs."""

from __future__ import annotations

from ratelens.__main__ import main
from ratelens.session import run_folder
from ratelens.sinks import datasets


def test_report_from_the_command_line(spark, sf001, capsys):
    out = run_folder(spark, "cli")
    main(["report", "--tables", sf001, "--out", out])
    shown = capsys.readouterr().out
    assert "fisher_gap" in shown and "kpis" in shown
    assert datasets.read(spark, out, "kpis").count() > 0
    main(["report", "--tables", sf001, "--out", out, "--restart"])
    assert datasets.read(spark, out, "trend").count() > 0
