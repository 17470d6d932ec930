"""Imputation and categorical encoding, fitted on training data and applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
)

from holdfast.config import MAX_INDICATORS
from holdfast.operators.features import unpivot_categories, unpivot_features
from holdfast.operators.ordered import compute_exact_quantiles
from holdfast.runtime import nested_literal
from holdfast.sources.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Placeholder used to encode nulls as a separate category.
MISSING_CATEGORY = "None"


def fit_medians(
    train_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, float]:
    """Return each feature's exact median, or 0 if it has no non-null values."""
    return fit_medians_per_subset(train_df, [lit(True)], features)[0]


def fit_medians_per_subset(
    df: DataFrame, subset_filters: Sequence[Column], features: Sequence[str]
) -> list[dict[str, float]]:
    """Compute :func:`fit_medians` for the rows matching each filter, in a single job."""
    medians = {}
    if features:
        membership_df = df.select(
            "*", posexplode(array(*subset_filters)).alias("set_no", "is_member")
        )
        values_df = unpivot_features(
            membership_df.where("is_member"), "set_no", features=features
        )
        median_rows = compute_exact_quantiles(
            values_df, ["set_no", "feature"], {"median": 0.5}
        ).collect()
        medians = {(index, name): median for index, name, median in median_rows}
    return [
        {name: medians.get((i, name), 0.0) for name in features}
        for i in range(len(subset_filters))
    ]


def fit_modes(
    train_df: DataFrame, categories: Sequence[str] = CATEGORICAL_FEATURES
) -> dict[str, str]:
    """Return each column's mode, breaking ties by smallest value. All-null columns are omitted."""
    modes_df = (
        unpivot_categories(train_df, categories=categories)
        .dropna()
        .groupBy("category", "value")
        .count()
        .groupBy("category")
        .agg(expr("min_by(value, struct(-count, value))"))
    )
    return dict(modes_df.collect())


def impute_numeric(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Fill nulls, casting the columns to double first because a median can be fractional."""
    return df.withColumns({name: expr(f"double({name})") for name in fills}).fillna(
        dict(fills)
    )


def impute_categorical(df: DataFrame, fills: Mapping[str, str]) -> DataFrame:
    """Fill nulls in the columns listed in ``fills``."""
    return df.fillna(dict(fills))


def category_index_column(category: str) -> str:
    """Return the name of the index column that :meth:`Vocabulary.with_slots` adds."""
    return f"{category}_slot"


@dataclass(frozen=True)
class Vocabulary:
    """The sorted distinct training values of each categorical column, for one-hot encoding.

    Nulls are imputed from ``modes``, or encoded as a separate category if the column has no entry.
    """

    values: Mapping[str, Sequence[str]]
    modes: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        categories: Sequence[str] = CATEGORICAL_FEATURES,
        fill_with_modes: bool = False,
        max_indicators: int = MAX_INDICATORS,
    ) -> "Vocabulary":
        """Collect the distinct values to the driver, raising if they exceed ``max_indicators``."""
        modes = fit_modes(train_df, categories) if fill_with_modes else {}
        values_df = unpivot_categories(
            impute_categorical(train_df, modes), categories=categories
        )
        sorted_df = values_df.fillna(MISSING_CATEGORY).distinct().orderBy("value")
        value_rows = sorted_df.limit(max_indicators + 1).collect()
        if len(value_rows) > max_indicators:
            raise ValueError(
                f"{', '.join(categories)} hold more than {max_indicators=} values"
            )
        return cls(
            {
                name: [value for category, value in value_rows if category == name]
                for name in categories
            },
            modes,
        )

    @property
    def indicator_names(self) -> list[str]:
        return [
            f"{name}_{value}"
            for name, values in self.values.items()
            for value in values
        ]

    @property
    def slot_columns(self) -> list[str]:
        return [category_index_column(name) for name in self.values]

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add an index column per categorical column. Unseen values share one extra, last index."""
        for name, values in self.values.items():
            indexer = StringIndexerModel.from_labels(
                list(values), "_text", category_index_column(name), handleInvalid="keep"
            )
            imputed_col = coalesce(name, lit(self.modes.get(name, MISSING_CATEGORY)))
            df = indexer.transform(df.withColumn("_text", imputed_col)).drop("_text")
        return df

    @property
    def n_places(self) -> int:
        return sum(map(len, self.values.values())) + 1

    def with_places(self, df: DataFrame) -> DataFrame:
        """Like :meth:`with_slots`, but with global indices across columns. Unseen values go last."""
        global_indices = {}
        offset = 0
        unseen_index = self.n_places - 1
        for index_col, values in zip(
            self.slot_columns, self.values.values(), strict=True
        ):
            global_indices[index_col] = expr(
                f"if({index_col} < {len(values)}, {offset} + int({index_col}), {unseen_index})"
            )
            offset += len(values)
        return self.with_slots(df).withColumns(global_indices)

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add one-hot ``indicators`` in ``indicator_names`` order. Unseen values encode as zeros."""
        one_hot_exprs = (
            f"transform(array_repeat(0, {len(values)}), (_, i) -> int(i = {category_index_column(name)}))"
            for name, values in self.values.items()
        )
        indicators = expr(f"concat({', '.join(one_hot_exprs)})")
        return self.with_slots(df).select(*df.columns, indicators.alias("indicators"))

    def with_vector(self, df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
        """Add ``features``, an MLlib vector of the numeric columns followed by the indicators."""
        one_hot_cols = [f"{name}_indicators" for name in self.values]
        indexed_df = self.with_slots(df)
        for name, values in self.values.items():
            # The encoder rejects empty strings as names, so give it only the number of categories.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
            indexed_df = indexed_df.withMetadata(category_index_column(name), metadata)
        # The last index is reserved for unseen values, so dropping it encodes them as all zeros.
        encoder = OneHotEncoder(
            inputCols=self.slot_columns, outputCols=one_hot_cols, dropLast=True
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
        )
        assembled_df = assembler.transform(
            encoder.fit(indexed_df).transform(indexed_df)
        )
        return assembled_df.select(*df.columns, "features")


def build_indicator_rows(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per merchant and indicator, with the indicator's name, position and value."""
    names = nested_literal(vocabulary.indicator_names, "array<string>")
    return (
        vocabulary.with_indicators(df)
        .select("merchant_id", posexplode("indicators").alias("position", "value"))
        .select(
            "merchant_id", get(names, "position").alias("feature"), "position", "value"
        )
    )


def with_model_input(
    df: DataFrame, fills: Mapping[str, float], vocabulary: Vocabulary
) -> DataFrame:
    """Add ``features``, an array of the imputed numeric features followed by the indicators."""
    features = concat(array(*fills), col("indicators").cast("array<double>"))
    encoded_df = vocabulary.with_indicators(impute_numeric(df, fills))
    return encoded_df.withColumn("features", features).drop("indicators")
