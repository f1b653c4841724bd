"""tripmart: a Spark-native trip warehouse.

Raw taxi-trip feeds go through bronze (landed as delivered, with lineage),
silver (cleaned, conformed, zones placed) and gold (a star schema of one trip
fact and five dimensions), and reports read the gold tables.  Everything is
expressed with the DataFrame API so Catalyst plans it and the work scales
with the cluster.
"""

__all__ = ["feeds", "schemas", "session"]
