"""The command line runs reports and the whole KPI run."""

from __future__ import annotations

import os

from basketlens.__main__ import main


def test_show_and_report(spark, odd, scratch, capsys):
    main(["show", odd, "shipping_speed_impact"])
    shown = capsys.readouterr().out
    assert "0-3 days" in shown and "refund_rate" in shown
    main(["report", odd, f"{scratch}/out"])
    assert "latest_day_kpis" in capsys.readouterr().out
    assert os.path.isdir(f"{scratch}/out/results/01_daily_kpis")
    assert spark.range(1).count() == 1
