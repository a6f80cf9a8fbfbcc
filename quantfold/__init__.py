"""quantfold: a Spark-native daily equity research stack.

Raw vendor landings become a daily bar table, bars are enriched with news
sentiment and strategy alpha scores, aligned to a shared trading calendar as a
(symbol, session) panel, turned into price/volume factors and forward labels,
scored by boosted-tree models or a formula signal, traded as a daily top-k
rotation and summarised against a benchmark index.  Every step is a function
over Spark DataFrames; the ``plans`` package wires them into jobs that read a
folder of landing tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
