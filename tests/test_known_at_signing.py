"""The panel by edition against one panel built for each signing year from the exports taken until then."""

from pyspark.sql import functions as F

from panelspark.operators import history as H
from panelspark.plans import cohort
from panelspark.plans.common import Inputs
from tests.conftest import rows_of_spark, same_rows

COLUMNS = ["otc_id", "player", "year_signed", "position", "player_id", "season", "attempts", "grades_offense", "grades_run", "pass_grade", "run_block_grade", "run_def_score"]


class KnownBy(Inputs):
    """Inputs without the exports taken after ``year``."""

    year = None

    def raw(self, name, required=None):
        rows = super().raw(name, required)
        return rows.where(F.year("pulled_at") <= self.year) if "pulled_at" in rows.columns else rows


def test_equal_to_a_panel_for_each_signing_year(spark, sf0001):
    found = cohort.features_known_at_signing(spark, sf0001).cache()
    contracts = Inputs(spark, sf0001).cohort.cache()
    total = 0
    for year in (2014, 2015, 2018, 2024):
        then = KnownBy(spark, sf0001)
        then.year = year
        rows = H.prior_seasons(contracts.where(F.col("year_signed") == year).select("otc_id", "player", "year_signed", "position"), then.panel)
        got, want = rows_of_spark(found.where(F.col("year_signed") == year)), rows_of_spark(rows.select(COLUMNS))
        assert same_rows(got, want), year
        total += len(got)
    assert total > 0


def test_an_export_taken_after_signing_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    before = rows_of_spark(cohort.features_known_at_signing(spark, sf0001).where("year_signed < 2021"))
    plain = Inputs.raw

    def restated(self, name, required=None):
        """Every export once more, taken in 2021 and with other grades."""
        rows = plain(self, name, required)
        if "pulled_at" not in rows.columns:
            return rows
        again = rows.withColumns({c: F.lit(1.0) for c in rows.columns if c.startswith("grades")}).withColumn("pulled_at", F.lit("2021-01-01").cast("timestamp"))
        return rows.unionByName(again)

    monkeypatch.setattr(Inputs, "raw", restated)
    after = cohort.features_known_at_signing(spark, sf0001)
    assert before and same_rows(rows_of_spark(after.where("year_signed < 2021")), before)
    assert after.where("year_signed >= 2021 and season < 2019 and grades_run <> 1").count() == 0
