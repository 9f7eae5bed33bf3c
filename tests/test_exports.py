"""Reading yearly CSV exports and part tables, on small made-up rows."""

from pyspark.sql import functions as F

from panelspark.operators.snapshots import with_season
from panelspark.plans.cohort import holdout_split
from panelspark.sources.exports import read_exports
from panelspark.sources.tables import schema_of


def test_exports_match_columns_by_name_and_take_the_season_from_the_file(spark, tmp_path):
    (tmp_path / "runs.csv").write_text("player_id,player,yards\n1,A,10\n2,B,NA\n")
    (tmp_path / "runs (2).csv").write_text("yards,player_id,player,extra\n7,1,A,x\nmany,3,C,y\n")
    (tmp_path / "runs of others.csv").write_text("player_id,player,yards\n9,Z,9\n")
    schema = "player_id bigint, player string, yards int, touches int, source_file string, pulled_at timestamp"
    rows = read_exports(spark, str(tmp_path), "runs", spark.createDataFrame([], schema).schema)
    assert rows.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    assert rows.where("pulled_at is null").count() == 0
    got = with_season(rows, "runs").select("season", "player_id", "player", "yards", "touches").collect()
    assert sorted(map(tuple, got), key=str) == [(2021, 1, "A", 7, None), (2021, 3, "C", None, None), (2023, 1, "A", 10, None), (2023, 2, "B", None, None)]


def test_exports_keep_quoted_text_and_their_own_times(spark, tmp_path):
    # Text made up to break a reader.
    (tmp_path / "runs.csv").write_text('player,pulled_at,player_id,rate,yards\n"Smith, ""Jo""\nJr.",2024-02-03 04:05:06.123456,1,NaN,\n" na ","",2,"NA",""\n"",NA,3,1e2,x\n')
    (tmp_path / "runs (10).csv").write_text("yards,rate\n")
    (tmp_path / "runs (11).csv").write_text("player\nnobody\n")
    (tmp_path / "runs (3).csv").write_text("yards,player\n5,É é\n5,É é\n")
    schema = "player string, player_id bigint, yards int, rate double, source_file string, pulled_at timestamp"
    rows = with_season(read_exports(spark, str(tmp_path), "runs", spark.createDataFrame([], schema).schema), "runs")
    got = rows.select("season", "player", "player_id", "yards", F.col("rate").cast("string"), F.col("pulled_at").cast("string")).where("season = 2023").collect()
    assert sorted(map(tuple, got), key=lambda r: r[2]) == [
        (2023, 'Smith, "Jo"\nJr.', 1, None, "NaN", "2024-02-03 04:05:06.123456"), (2023, " na ", 2, None, None, None), (2023, None, 3, None, "100.0", None)]
    other = rows.where("season <> 2023").collect()
    assert [(r.season, r.player, r.yards, r.player_id) for r in other] == [(2020, "É é", 5, None)] * 2 and all(r.pulled_at for r in other)


def test_default_holdout_needs_contracts_only(spark, tmp_path):
    rows = [(1, "B", 2020, 0.1), (2, "B", 2021, 0.2), (3, "A", 2020, 0.1), (3, "A", 2020, 0.1), (4, None, 2020, 0.1)]
    few = spark.createDataFrame(rows, "otc_id long, player string, year_signed int, apy_cap_pct double")
    columns = [(F.col(f.name) if f.name in few.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of("player_contracts").fields]
    few.select(columns).write.parquet(str(tmp_path / "player_contracts.parquet"))
    got = {tuple(r)[1:3] + (r.part,) for r in holdout_split(spark, str(tmp_path)).collect()}
    assert got == {("B", 2020, "holdout"), ("B", 2021, "holdout"), ("A", 2020, "train")}
