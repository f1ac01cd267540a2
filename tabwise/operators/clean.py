"""Filling missing values with statistics fitted on training rows.

Both fillers are ``pyspark.ml`` estimators, so they fit once on training rows,
carry their statistics in params, and apply unchanged to test rows inside a
``Pipeline`` or a cross-validation fold.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.operators.stats import column_modes


class _ModeParams(HasInputCols, HasOutputCols):
    missingValues = Param(Params._dummy(), "missingValues",
                          "text values that mean 'missing', besides NULL",
                          typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(missingValues=["unknown"])

    def _outputs(self) -> list[str]:
        if self.isDefined(self.outputCols):
            return self.getOutputCols()
        return self.getInputCols()


class ModeImputer(Estimator, _ModeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replace NULL and missing markers in string columns by each column's most frequent known value.

    Ties go to the smallest value.  A column with no known value is left as it is.
    Output columns default to the input columns (filled in place).
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, missingValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ModeImputerModel":
        cols = self.getInputCols()
        rows = column_modes(dataset, cols, self.getOrDefault(self.missingValues)).collect()
        by_name = {r["column_name"]: r["mode"] for r in rows}
        model = ModeImputerModel(modes=[by_name.get(c) or "" for c in cols],
                                 hasMode=[int(by_name.get(c) is not None) for c in cols])
        return self._copyValues(model)


class ModeImputerModel(Model, _ModeParams, DefaultParamsReadable, DefaultParamsWritable):
    modes = Param(Params._dummy(), "modes", "fitted mode per input column",
                  typeConverter=TypeConverters.toListString)
    hasMode = Param(Params._dummy(), "hasMode", "1 where the column had a known value, else 0",
                    typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, modes=None, hasMode=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fitted_modes(self) -> dict[str, str | None]:
        cols = self.getInputCols()
        modes = self.getOrDefault(self.modes)
        has = self.getOrDefault(self.hasMode)
        return {c: (m if h == 1 else None) for c, m, h in zip(cols, modes, has)}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        missing = self.getOrDefault(self.missingValues)
        outputs = {}
        for (src, mode), out in zip(self.fitted_modes().items(), self._outputs()):
            c = F.col(src)
            outputs[out] = c if mode is None else F.when(c.isNull() | c.isin(*missing), F.lit(mode)).otherwise(c)
        return dataset.withColumns(outputs)
