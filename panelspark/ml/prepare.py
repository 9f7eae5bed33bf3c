"""Model input preparation: label checks, category codes and scaling.

Fitted state (category codes, per-feature mean and scale) is small and bounded by the schema, so
it lives on the driver and is saved as JSON beside the model. Every transformation is a single
projection applied by Spark to all rows.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelspark.functions.labels import is_valid_label

LABEL = "apy_cap_pct"
NON_FEATURES = ("player", "holdout", LABEL)


class UnseenCategory(ValueError):
    """Raised when rows to be coded carry a value the codes were not fitted on."""


@dataclass
class LabelCodes:
    """Codes 0..k-1 for the distinct non-null values of a text column, in binary sort order."""

    column: str
    codes: DataFrame  # (value, code)

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "LabelCodes":
        values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
        # The window spans only the distinct values (the category cardinality), not the rows.
        coded = values.select("value", (F.dense_rank().over(Window.orderBy("value")) - 1).cast("int").alias("code"))
        return cls(column, coded)

    def transform(self, df: DataFrame, output: str = "code") -> DataFrame:
        """Attach codes; a null value gets a null code, an unseen value fails the job."""
        unseen = df.select(F.col(self.column).alias("value")).where(F.col("value").isNotNull()).join(
            self.codes, "value", "left_anti"
        )
        first = unseen.select("value").limit(1).collect()
        if first:
            raise UnseenCategory(f"unseen value {first[0]['value']!r} in column {self.column}")
        codes = self.codes.withColumnRenamed("value", "_v").withColumnRenamed("code", output)
        return df.join(codes, df[self.column] == codes["_v"], "left").drop("_v")


def code_name(column: str) -> str:
    return f"{column}_code"


def category_values(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The distinct non-null values of text columns in code point order: a value's place, from 0, is its code.

    A column that serves as a feature has few values, so they are kept beside the scaling.
    """
    found = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in columns]).first() if columns else {}
    return {c: found[c] for c in columns}


def with_codes(df: DataFrame, categories: dict[str, list[str]]) -> DataFrame:
    """``df`` with a column ``<name>_code`` for each text column: null stays null, a value without a code fails the job."""
    for name, values in categories.items():
        place = F.array_position(F.lit(values) if values else F.array().cast("array<string>"), F.col(name))
        unseen = F.raise_error(F.concat(F.lit("unseen value '"), F.col(name), F.lit(f"' in column {name}"))).cast("int")
        df = df.withColumn(code_name(name), F.when(F.col(name).isNull(), None).when(place > 0, (place - 1).cast("int")).otherwise(unseen))
    return df


def feature_columns(df: DataFrame, exclude: tuple[str, ...] = NON_FEATURES) -> list[str]:
    """Numeric columns that are features, in table order."""
    return [
        f.name for f in df.schema.fields if f.name not in exclude and isinstance(f.dataType, NumericType)
    ]


def training_rows(table: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows that may train a model: not held out, with a usable label."""
    rows = table.where(~F.col("holdout")) if "holdout" in table.columns else table
    return rows.where(is_valid_label(label))


def _clean(c: Column | str) -> Column:
    """A feature value as double; NaN, infinities and values beyond single precision (which the
    model's float input cannot hold) count as missing."""
    v = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(is_valid_label(v), v)


def raw_array(df: DataFrame, features: list[str]) -> Column:
    """The features of a row as one double array in training order, matched by name; a feature
    the rows lack is missing."""
    have = set(df.columns)
    names = ["`" + c.replace("`", "``") + "`" if c in have else "NULL" for c in features]
    # Hundreds of columns: as SQL text they are planned far sooner than as column objects.
    return F.expr(f"array({', '.join(f'CAST({name} AS DOUBLE)' for name in names)})")


def _constant_array(values: list[float | None]) -> Column:
    """A double array constant, written as one JSON text that Catalyst folds into a literal."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


@dataclass
class Scaling:
    """Per-feature mean and population standard deviation of the training rows' present values.

    A feature with deviation 0 gets scale 1; a feature with no training value stays missing.
    All per-row work is one array expression, so the plan stays small however wide the table is.
    """

    features: list[str]
    mean: dict[str, float | None]
    scale: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, features: list[str]) -> "Scaling":
        """One aggregation over the long form (feature index, value): partial aggregates per
        feature are combined map-side, so only (features x partitions) rows are shuffled."""
        cells = train.select(F.posexplode(raw_array(train, features)).alias("i", "raw")).where("raw is not null")
        v = _clean(F.col("raw"))
        stats = (
            cells.groupBy("i")
            .agg(F.avg(v).alias("m"), F.stddev_pop(v).alias("s"))
            .collect()
        )
        by_index = {r["i"]: r for r in stats}
        mean, scale = {}, {}
        for i, c in enumerate(features):
            r = by_index.get(i)
            m, s = (r["m"], r["s"]) if r else (None, None)
            mean[c] = m
            scale[c] = None if m is None else (1.0 if (s is None or s == 0 or math.isnan(s)) else s)
        return cls(list(features), mean, scale)

    def scaled_array(self, df: DataFrame) -> Column:
        """Scaled features in training order; missing (or unusable) cells stay null."""
        means = _constant_array([self.mean[c] for c in self.features])
        scales = _constant_array([self.scale[c] for c in self.features])
        return F.transform(
            raw_array(df, self.features),
            lambda v, i: F.when(is_valid_label(v), (v - F.element_at(means, i + 1)) / F.element_at(scales, i + 1)),
        )

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "mean": self.mean, "scale": self.scale})

    @classmethod
    def from_json(cls, text: str) -> "Scaling":
        d = json.loads(text)
        return cls(d["features"], d["mean"], d["scale"])


def float32(c: Column) -> Column:
    """Round to single precision and widen back, as the model sees the value."""
    return c.cast("float").cast("double")
