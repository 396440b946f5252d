"""Defaults shared by the jobs.  Every job takes these as parameters."""

# Column names of the call table.
KEY = "call_id"
TEXT = "summary"
TAG = "app_tag"
TS = "call_ts"

# Chunking: greedy wrap width in code points, and rows per scoring slice.
CHUNK_WIDTH = 500
SLICE_ROWS = 1000

# Columns a summary adds to a call row.
SCORE_COLUMNS = ["average_score", "first_chunk_score", "last_chunk_score", "num_chunks"]
SUMMARY_COLUMNS = SCORE_COLUMNS + ["failed_chunks"]
SIGNED_COLUMNS = ["signed_average_score", "signed_first_chunk_score", "signed_last_chunk_score"]

# Detector inputs: numeric features in vector order, then the one-hot tag.
NUMERIC_FEATURES = ["nps", "ncr", "average_score", "first_chunk_score", "last_chunk_score"]

# Isolation Forest settings.
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_SEED = 42
CONTAMINATION = 0.01

# Report metrics, cast to double and unpivoted.
METRICS = ["nps", "ncr", "average_score", "first_chunk_score", "last_chunk_score"]

# Labels a scorer may emit.
POSITIVE, NEGATIVE, NEUTRAL = "POSITIVE", "NEGATIVE", "NEUTRAL"
