"""Jobs: each function takes (spark, folder of tables) and returns the result DataFrame.

Modules group the jobs by the data they serve: loans (database-style scoring
and write-back), hydraulic (files of sensor lines and readings), monitoring
(metrics over logged predictions), profiling, features, credit and training.
"""
