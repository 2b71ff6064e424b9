"""Model input columns and their assembly into MLlib feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.numbers import nan_as_null, fill_missing


@dataclass(frozen=True)
class Predictors:
    """Ordered predictor column names. `categorical` marks categorical columns by name or index."""

    names: Sequence[str]
    categorical: Sequence[str | int] = ()

    def __post_init__(self):
        names = tuple(self.names)
        categorical_names = {
            names[item] if isinstance(item, int) else item for item in self.categorical
        }
        if not names or len(set(names)) < len(names):
            raise ValueError("predictors must be one or more different columns")
        if unknown := categorical_names - set(names):
            raise ValueError(
                f"categorical columns are not among the predictors: {sorted(unknown)}"
            )
        object.__setattr__(self, "names", names)
        object.__setattr__(
            self,
            "categorical",
            tuple(name for name in names if name in categorical_names),
        )

    @property
    def numeric(self) -> tuple[str, ...]:
        """The names of the numeric (non-categorical) predictors."""
        return tuple(name for name in self.names if name not in self.categorical)

    def only(self, names: Sequence[str]) -> Predictors:
        """Return a subset of the predictors in the given order."""
        return Predictors(names, [name for name in names if name in self.categorical])

    def assemble(self, df: DataFrame) -> DataFrame:
        """Replace the predictor columns with a `features` vector, filling null and NaN with -1."""
        # Use a single lambda: one expression per feature generates a method too large for the JVM to compile.
        values = F.array(*(F.col(name).cast("double") for name in self.names))
        filled = F.transform(values, lambda value: fill_missing(nan_as_null(value)))
        return df.select("*", self.pack(filled)).drop(*self.names)

    def pack(
        self, values: Column, code_counts: Mapping[str, int] | None = None
    ) -> Column:
        """Convert an array with one number per predictor to a `features` vector.

        The ML attribute metadata names each feature and marks the categorical ones. MLlib trees also
        need the cardinality of each categorical feature (`code_counts`), with categories indexed from 0.
        """
        attrs: dict[str, list[dict]] = {}
        for index, name in enumerate(self.names):
            attr = {"idx": index, "name": name}
            if name in self.categorical and code_counts:
                attr["num_vals"] = code_counts[name]
            attrs.setdefault(
                "nominal" if name in self.categorical else "numeric", []
            ).append(attr)
        metadata = {"ml_attr": {"attrs": attrs, "num_attrs": len(self.names)}}
        return array_to_vector(values).alias("features", metadata=metadata)
