"""Machine learning jobs that take `(spark, source, output)` and train, score and evaluate a model.

Each model is trained only on data available before a cutoff date and evaluated on later data.
Features are built by aggregation, and models are fitted with Spark ML.
"""
