"""Preparing text corpora for language-model training: one module per operator.

Every operator takes and returns DataFrames. Functions that run inside Python tasks are sent
with the task, so executors need the third-party libraries but not this package.
"""

from lendspark.functions.shipping import ship_by_value

ship_by_value(__name__)
