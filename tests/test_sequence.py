"""Distributed numbering against a brute-force pandas numbering, with one hot group."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlens.operators.sequence import number_rows, number_within_groups


def _data(spark):
    # Group 7 holds a third of the rows, so it spans several range partitions.
    rows = [(i, 7 if i % 3 == 0 else i % 11, (i * 37) % 101) for i in range(3000)]
    rows += [(3000 + i, None, i % 5) for i in range(40)]
    return spark.createDataFrame(rows, "id long, grp long, v long")


def test_number_rows_matches_sorted_position(spark):
    df = _data(spark)
    got = number_rows(df, [F.desc("v"), F.asc("id")], "n", partitions=6).toPandas()
    want = df.toPandas().sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    want["n"] = range(1, len(want) + 1)
    merged = got.merge(want, on="id", suffixes=("", "_want"))
    assert len(merged) == len(want)
    assert (merged["n"] == merged["n_want"]).all()


def test_number_within_groups_matches_window(spark):
    df = _data(spark)
    got = number_within_groups(df, ["grp"], ["v", "id"], "k", partitions=6).toPandas()
    pdf = df.toPandas()
    pdf["grp"] = pdf["grp"].fillna(-1)
    pdf = pdf.sort_values(["grp", "v", "id"])
    pdf["k"] = pdf.groupby("grp").cumcount() + 1
    merged = got.merge(pdf[["id", "k"]], on="id", suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged["k"] == merged["k_want"]).all()


def test_scan_within_groups_matches_windows(spark):
    from basketlens.operators.sequence import scan_within_groups

    df = _data(spark).withColumn("flag", (F.col("v") % 17 == 0).cast("int"))
    got = scan_within_groups(df, ["grp"], ["v", "id"], counts=["pos"],
                             max_before={"flag_before": "flag"}, previous={"prev_v": "v"},
                             partitions=6).toPandas()
    pdf = df.toPandas()
    pdf["grp"] = pdf["grp"].fillna(-1)
    pdf = pdf.sort_values(["grp", "v", "id"])
    g = pdf.groupby("grp")
    pdf["pos_want"] = g.cumcount() + 1
    pdf["flag_before_want"] = g["flag"].transform(lambda s: s.cummax().shift(1))
    pdf["prev_v_want"] = g["v"].shift(1)
    merged = got.merge(pdf[["id", "pos_want", "flag_before_want", "prev_v_want"]], on="id")
    assert len(merged) == len(pdf)
    assert (merged["pos"] == merged["pos_want"]).all()
    assert (merged["flag_before"].fillna(-9).astype(float)
            == merged["flag_before_want"].fillna(-9).astype(float)).all()
    assert (merged["prev_v"].fillna(-9).astype(float) == merged["prev_v_want"].fillna(-9).astype(float)).all()
