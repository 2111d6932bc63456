"""marketframe: Spark DataFrame jobs for daily stock-market data.

The library turns a raw price feed (``bar_feed``), a company listing file
(``listings``) and raw mixed text drops (``feed_lines``) into curated tables
and reports: per-ticker summaries, sector-year reports and similar-company
pairs. Every operator is a plain function over DataFrames built from Spark's
own expressions, so Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
