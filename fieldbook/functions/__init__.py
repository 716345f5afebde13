"""Column expressions shared by the operators; all are built-in Spark functions, so they stay inside whole-stage codegen."""

from fieldbook.functions.columns import *
