"""tidings: entity and sentiment analytics over news feeds, built on Spark DataFrames.

The package turns raw feed responses into cleaned headlines and sentences, finds the
entities the headlines name, labels each article positive or negative, and reports
which entities are covered most and how positively. It also keeps a newsletter
subscriber table, discovers feeds in crawled pages and compares sentiment models.

Every operator takes and returns DataFrames; runnable jobs live in ``tidings.plans``.
"""

__version__ = "0.1.0"
