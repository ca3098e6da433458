"""quarry: Spark-native data work around AI applications.

Composable DataFrame functions for personal-data screening, document search,
conversation and tool-log processing, structuring of model output, sales
analytics and batch inference with a model the user supplies.  Every operator
takes and returns DataFrames and is meant for ``df.transform`` chains.
"""

__version__ = "0.1.0"
