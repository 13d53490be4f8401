"""campuspulse: Spark jobs for university building sensor data.

Raw sensor records become windowed, threshold-flagged readings, live room
state and alerts; the stored history answers latest-value, roll-up and
calendar questions; the model inputs become features, boosted-tree
forecasters and profile tables.  Every operator is a DataFrame to DataFrame
function, so the same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
