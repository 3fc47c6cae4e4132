"""Insert-only merges, run-by-run loads and restarts on small built rows."""

import random

import pytest
from pyspark.sql import functions as F

from strata.operators import writes
from strata.operators.merge import rows_to_insert, rows_to_insert_by_run
from strata.operators.positions import with_global_position
from strata.operators.writes import SchemaMismatch, append_checked, merge_insert_new, save_table, write_overwrite
from strata.plans.loads import RunStore, append_with_schema_check, load_landed_runs
from strata.plans.profiles import column_profile, table_shape
from strata.schemas import BRONZE_COLUMNS, INPUT_SCHEMAS, SHORT_VOLUME_BRONZE, SHORT_VOLUME_LANDED
from strata.sources.tables import read_table, table_exists


def _bronze_row(ticker, date, short=1):
    row = dict.fromkeys(BRONZE_COLUMNS)
    row.update(ticker=ticker, date=date, short_volume=short)
    return tuple(row[c] for c in BRONZE_COLUMNS)


def _bronze(spark, rows):
    return spark.createDataFrame([_bronze_row(*r) for r in rows], SHORT_VOLUME_BRONZE)


def _landed(spark, rows):
    import datetime as dt

    out = []
    for run_id, page, ticker, date, short in rows:
        at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=run_id, minutes=page)
        out.append((run_id, page, at, *_bronze_row(ticker, date, short)))
    return spark.createDataFrame(out, SHORT_VOLUME_LANDED)


def _keys(df):
    return sorted((r["ticker"] or "", r["date"] or "", r["short_volume"]) for r in df.collect())


# Rows include a NULL date, a NULL ticker, a repeat inside a run and a
# restated key in a later run.
LANDED = [
    (1, 1, "AAA", "2026-01-02", 10),
    (1, 1, "AAA", "2026-01-02", 10),
    (1, 2, "BBB", None, 5),
    (1, 2, None, "2026-01-02", 7),
    (2, 1, "AAA", "2026-01-02", 99),
    (2, 1, "CCC", "2026-01-03", 3),
    (2, 2, "BBB", None, 6),
]
BRONZE = [("ZZZ", "2026-01-01"), ("CCC", "2026-01-03")]


def test_anti_join_never_matches_null_keys(spark):
    src = _bronze(spark, [("AAA", None), (None, "2026-01-01"), ("ZZZ", "2026-01-01")])
    tgt = _bronze(spark, [("AAA", None), ("ZZZ", "2026-01-01")])
    assert len(rows_to_insert(src, tgt).collect()) == 2
    assert len(rows_to_insert(src, tgt, null_safe=True).collect()) == 1
    assert len(rows_to_insert(src, tgt).collect()) == 2
    assert len(rows_to_insert(src, tgt, condition="target.ticker = source.ticker").collect()) == 1


@pytest.mark.parametrize("null_safe", [False, True])
def test_run_by_run_load_equals_one_pass(spark, tmp_path, null_safe):
    landed, bronze = _landed(spark, LANDED), _bronze(spark, BRONZE)
    store = RunStore(spark, str(tmp_path / "bronze"), SHORT_VOLUME_BRONZE, base=bronze)
    load_landed_runs(store, landed, null_safe=null_safe)
    one_pass = rows_to_insert_by_run(
        landed.withColumn("rank", F.col("run_id")), bronze, "rank", null_safe=null_safe
    ).select(*BRONZE_COLUMNS)
    assert _keys(store.read()) == _keys(bronze.unionByName(one_pass))
    added = _keys(store.read())
    assert added.count(("AAA", "2026-01-02", 10)) == 2
    assert ("AAA", "2026-01-02", 99) not in added
    assert added.count(("BBB", "", 5)) == 1
    assert added.count(("BBB", "", 6)) == (0 if null_safe else 1)


def test_restart_redoes_an_interrupted_run_without_leftovers(spark, tmp_path):
    landed, bronze = _landed(spark, LANDED), _bronze(spark, BRONZE)
    ref = RunStore(spark, str(tmp_path / "ref"), SHORT_VOLUME_BRONZE, base=bronze)
    load_landed_runs(ref, landed)
    store = RunStore(spark, str(tmp_path / "bronze"), SHORT_VOLUME_BRONZE, base=bronze)
    load_landed_runs(store, landed, max_runs=1)
    # A crash after run 2 wrote its rows but before it was committed.
    store.write(landed.filter(F.col("run_id") == 2).select(*BRONZE_COLUMNS, F.col("run_id").alias("ingest_run")))
    assert store.committed_runs() == {1}
    load_landed_runs(store, landed)
    assert _keys(store.read()) == _keys(ref.read())
    load_landed_runs(store, landed)
    assert _keys(store.read()) == _keys(ref.read())


def test_append_refuses_mismatched_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    good = _bronze(spark, BRONZE)
    assert append_checked(spark, good, path, SHORT_VOLUME_BRONZE)
    bad = good.withColumn("short_volume", F.col("short_volume").cast("double"))
    with pytest.raises(SchemaMismatch):
        append_checked(spark, bad, path, SHORT_VOLUME_BRONZE)
    assert not append_checked(spark, good.limit(0), path, SHORT_VOLUME_BRONZE)
    assert spark.read.parquet(path).count() == 2


def test_merge_creates_missing_table_then_inserts_only_new(spark, tmp_path):
    path = str(tmp_path / "silver")
    merge_insert_new(spark, _bronze(spark, BRONZE), path, SHORT_VOLUME_BRONZE)
    merge_insert_new(spark, _bronze(spark, BRONZE + [("NEW", "2026-02-02")]), path, SHORT_VOLUME_BRONZE)
    assert sorted(r["ticker"] for r in read_table(spark, path, SHORT_VOLUME_BRONZE).collect()) == ["CCC", "NEW", "ZZZ"]


def test_failed_overwrite_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "kept")

    def ids():
        return sorted(r.id for r in read_table(spark, path, spark.range(1).schema).collect())

    write_overwrite(spark.range(3), path)
    with pytest.raises(Exception, match="broken row"):
        write_overwrite(spark.range(5).withColumn("id", F.expr("if(id = 4, raise_error('broken row'), id)")), path)
    assert ids() == [0, 1, 2]
    write_overwrite(read_table(spark, path, spark.range(1).schema).where("id > 0"), path)
    assert ids() == [1, 2]


@pytest.mark.parametrize("there", [False, True])
def test_overwrite_killed_before_its_last_step_changes_nothing(spark, tmp_path, monkeypatch, there):
    path = str(tmp_path / "table")
    if there:
        spark.range(3).write.parquet(path)
    with monkeypatch.context() as killed:
        killed.setattr(writes, "enter_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_overwrite(spark.range(9), path)
    assert table_exists(spark, path) == there
    if there:
        assert read_table(spark, path, spark.range(1).schema).count() == 3
    assert save_table(spark.range(9), path, "ignore") == ("skipped" if there else "written")
    write_overwrite(spark.range(2), path)
    assert save_table(spark.range(5), path, "append") == "written"
    assert read_table(spark, path, spark.range(1).schema).count() == 7


def test_every_file_is_checked(spark, tmp_path):
    good = _bronze(spark, BRONZE)
    tables = {"short_volume_bronze": good, "short_volume_landed": _landed(spark, LANDED)}
    for odd in (None, "short_volume_bronze", "short_volume_landed"):
        root = str(tmp_path / f"odd-{odd}")
        for name, rows in tables.items():
            rows.repartition(5).write.parquet(f"{root}/{name}.parquet")
        if odd:
            tables[odd].drop("total_volume").coalesce(1).write.mode("append").parquet(f"{root}/{odd}.parquet")
            with pytest.raises(SchemaMismatch, match=odd):
                append_with_schema_check(spark, root)
        else:
            assert append_with_schema_check(spark, root).count() == len(BRONZE) + len(LANDED)
    bare = str(tmp_path / "bare")
    good.drop("total_volume").write.parquet(f"{bare}/short_volume_bronze.parquet")
    tables["short_volume_landed"].write.parquet(f"{bare}/short_volume_landed.parquet")
    with pytest.raises(SchemaMismatch):
        append_with_schema_check(spark, bare)


@pytest.mark.parametrize("keys", [(), ("ticker",)])
def test_rows_outside_ranges_without_a_nested_loop(spark, capsys, keys):
    rng = random.Random(6)
    rows = [(rng.choice("AB"), rng.choice([None, *range(-3000, 3000)])) for _ in range(400)]
    ranges = []
    for width in [0, 1, 5, 40, 700] * 4:
        low = rng.randrange(-3000, 3000)
        ranges.append((rng.choice("AB"), low, low + width))
    ranges += [("A", None, 5), ("A", 9, 3)]
    to_dates = "ticker", "date_from_unix_date(day) AS day"
    source = spark.createDataFrame(rows, "ticker string, day int").selectExpr(*to_dates)
    target = spark.createDataFrame(ranges, "ticker string, a int, b int").selectExpr(
        "ticker", "date_from_unix_date(a) AS valid_from", "date_from_unix_date(b) AS valid_to"
    )
    left = rows_to_insert(source, target, keys, within=("day", "valid_from", "valid_to"))
    got = left.selectExpr("ticker", "unix_date(day)").collect()
    want = [
        (t, d) for t, d in rows
        if d is None or not any(a is not None and a <= d <= b and (not keys or t == k) for k, a, b in ranges)
    ]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str) and 0 < len(want) < len(rows)
    left.explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_ties_are_spread_and_numbered_without_gaps(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(0, 20_000, 1, 4).selectExpr("if(id % 2 = 0, 7, id) AS k")
    placed = with_global_position(rows, [F.col("k").asc()])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = placed.withColumn("part", F.spark_partition_id()).collect()
    assert sorted(r.position for r in got) == list(range(1, 20_001))
    assert [r.k for r in sorted(got, key=lambda r: r.position)] == sorted(r.k for r in got)
    assert len({r.part for r in got if r.k == 7}) > 2
    assert with_global_position(rows.limit(0), [F.col("k")]).count() == 0


def test_profiles_show_columns_that_only_the_files_know(spark, tmp_path):
    root = str(tmp_path)
    for name, schema in INPUT_SCHEMAS.items():
        table = spark.createDataFrame([], schema)
        table.withColumn("extra", F.lit(1)).write.parquet(f"{root}/{name}.parquet")
    assert {r.table_name: r["columns"] for r in table_shape(spark, root).collect()} == {n: len(s) + 1 for n, s in INPUT_SCHEMAS.items()}
    assert column_profile(spark, root).where("column_name = 'extra' AND data_type = 'int'").count() == len(INPUT_SCHEMAS)
