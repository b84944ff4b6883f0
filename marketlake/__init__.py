"""marketlake: marketplace analytics on Spark.

Raw exports -> typed silver tables -> gold star schema -> daily metrics in
three families (lake, serving, snapshot), with table-writing jobs, streaming
upkeep, sketches and two Spark ML models. See the README for the layout.
"""
