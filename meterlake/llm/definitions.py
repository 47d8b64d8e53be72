"""DuckDB reference SQL defining the expected output of text queries, or their count-based parts."""

from importlib.resources import files

_SQL_DIR = files("meterlake.llm").joinpath("sql")

BENCHMARK_OVERLAP = _SQL_DIR.joinpath("benchmark_overlap.sql").read_text()
REPETITION_COUNTS = _SQL_DIR.joinpath("repetition_counts.sql").read_text()
UNIGRAM_SCORES = _SQL_DIR.joinpath("unigram_scores.sql").read_text()
