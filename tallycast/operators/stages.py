"""Base classes and helpers for the library's ``pyspark.ml`` pipeline stages."""

from collections.abc import Callable
from pkgutil import resolve_name

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from tallycast.functions.sql import literal


def declare_param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable so that the stage can be saved."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that are configured with keyword arguments and persisted as their params."""

    defaults: dict = {}

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**settings)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)

    def write(self) -> DefaultParamsWriter:
        return ParamsWriter(self)


class ParamsWriter(DefaultParamsWriter):
    """Writes the standard MLlib metadata file from a SQL literal, which avoids starting a Python worker."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        self.sparkSession.sql(f"SELECT {literal(metadata)} AS value").write.text(
            f"{path}/metadata"
        )


class FunctionStage(Stage, Transformer):
    """Wraps a DataFrame-to-DataFrame function as a transformer. The function is saved by name, not pickled."""

    function = declare_param(
        "function", "importable name of the function, as module:name"
    )

    @classmethod
    def of(cls, function: Callable[[DataFrame], DataFrame]) -> "FunctionStage":
        if "<" in function.__qualname__:
            raise ValueError(
                "a stage function must be defined at the top level of a module"
            )
        return cls(function=f"{function.__module__}:{function.__qualname__}")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return resolve_name(self["function"])(dataset)


def with_prediction(
    df: DataFrame, predict: Callable[[DataFrame], DataFrame], *output_cols: str
) -> DataFrame:
    """Append a model's output columns, leaving the input columns unchanged by its preprocessing steps."""
    return predict(df.selectExpr("*", "struct(*) AS _input")).select(
        "_input.*", *output_cols
    )
