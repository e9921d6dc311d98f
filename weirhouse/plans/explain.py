"""Inspect the properties of a physical plan that affect scalability."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from dataclasses import dataclass

from pyspark.sql import DataFrame

_ALL_PAIRS_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
_ROW_AT_A_TIME_OPERATORS = ("BatchEvalPython", "BatchEvalPythonUDTF")


@dataclass(frozen=True)
class PlanSummary:
    """A parsed view of `explain("formatted")` output."""

    text: str

    @classmethod
    def of(cls, df: DataFrame) -> "PlanSummary":
        with redirect_stdout(io.StringIO()) as output:
            df.explain("formatted")
        return cls(output.getvalue())

    @property
    def operators(self) -> Counter[str]:
        """The number of occurrences of each physical operator."""
        return Counter(re.findall(r"^\(\d+\) (\w+)", self.text, re.MULTILINE))

    @property
    def shuffles(self) -> int:
        return self.operators["Exchange"]

    @property
    def hazards(self) -> list[str]:
        """Operators that compare all pairs of rows or call Python once per row."""
        return [
            name
            for name in _ALL_PAIRS_OPERATORS + _ROW_AT_A_TIME_OPERATORS
            if name in self.operators
        ]

    def scan_detail(self, label: str) -> str:
        """Return the scan nodes' values for a label such as `PushedFilters`, `PartitionFilters` or `ReadSchema`."""
        return " ".join(re.findall(rf"^{label}: (.*)", self.text, re.MULTILINE))
