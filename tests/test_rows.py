"""Arrays to rows: same rows as explode, without a second evaluation."""

from pyspark.sql import functions as F

from quarry.functions.rows import explode_map_rows, explode_rows, inline_rows


def test_explode_rows_matches_explode_and_keeps_null_elements(spark):
    df = spark.createDataFrame([(1, ["a", None, "b"]), (2, []), (3, None)], "id int, xs array<string>")
    rows = explode_rows(df, ["id"], F.col("xs"), "x", pos="p").collect()
    assert sorted(((r.id, r.p, r.x) for r in rows), key=lambda t: t[:2]) == [(1, 0, "a"), (1, 1, None), (1, 2, "b")]
    plain = sorted(((r.id, r.x) for r in df.select("id", F.explode("xs").alias("x")).collect()), key=repr)
    mine = sorted(((r.id, r.x) for r in explode_rows(df, ["id"], F.col("xs"), "x").collect()), key=repr)
    assert mine == plain


def test_inline_and_map_rows(spark):
    df = spark.createDataFrame([(1, "a=1,b=2"), (2, "")], "id int, s string")
    pairs = F.transform(F.split("s", ","), lambda kv: F.struct(F.split(kv, "=")[0].alias("k"),
                                                                  F.split(kv, "=")[1].alias("v")))
    got = sorted(tuple(r) for r in inline_rows(df.where("s != ''"), ["id"], pairs).collect())
    assert got == [(1, "a", "1"), (1, "b", "2")]
    m = F.map_from_arrays(F.array(F.lit("x"), F.lit("y")), F.array(F.lit(1), F.lit(2)))
    got = sorted(tuple(r) for r in explode_map_rows(df.where("id = 1"), ["id"], m, "key", "value").collect())
    assert got == [(1, "x", 1), (1, "y", 2)]


def test_array_expression_is_not_copied_into_a_filter(spark, capsys):
    # An array computed as a column, as the scanning operators do.  With a
    # plain explode the plan evaluates the scan in an inferred filter too.
    df = spark.range(3).select("id", F.concat(F.lit("ab12cd"), F.col("id").cast("string")).alias("s"))
    df = df.withColumn("arr", F.regexp_extract_all(F.col("s"), F.lit("[0-9]+"), 0))

    def evaluations(out):
        out.explain("formatted")
        return sum("regexp_extract_all" in line for line in capsys.readouterr().out.splitlines())

    plain = evaluations(df.select("id", F.explode("arr").alias("n")))
    mine = evaluations(explode_rows(df, ["id"], F.col("arr"), "n"))
    assert mine == 1 and plain >= mine


def test_utc_date_ignores_the_session_time_zone(spark):
    import datetime as dt

    from quarry.functions.times import utc_date

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.sql("SELECT timestamp'2026-01-01 01:00:00Z' AS a, timestamp'2025-12-31 23:30:00Z' AS b")
        row = df.select(utc_date(F.col("a")).alias("a"), utc_date(F.col("b")).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.a, row.b) == (dt.date(2026, 1, 1), dt.date(2025, 12, 31))
