"""Website-visit analytics on Spark.

``functions`` holds column expressions, ``operators`` DataFrame-to-DataFrame
steps, ``sources`` topics and stored tables, ``streaming`` the streaming jobs
and their sinks, and ``plans`` each report or job as a function of a session
and a tables folder.
"""
