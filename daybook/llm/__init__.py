"""Operators that turn raw text into training data for language models.

Unless its docstring says otherwise, an operator that adds columns to a DataFrame follows these rules:

- It returns one row per input row, so duplicates are preserved and empty input produces empty output.
- Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and text of any length is
  processed without truncation.
- Other columns pass through, including nulls. An output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
