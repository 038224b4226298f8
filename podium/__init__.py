"""Medal-records analytics on Spark.

Loads delivered medal lines, cleans and types them, and answers questions
about participation, medal totals, top gold winners and youngest champions
with DataFrame and SQL plans that run unchanged on a laptop or a cluster.
"""
