"""storepulse: store availability, student records and city weather jobs on Spark.

Every public job is a plain function from DataFrames (or a session and a
folder of tables) to a DataFrame.  Nothing collects table data to the driver;
sinks take explicit output paths.
"""

__version__ = "0.1.0"
