"""Machine learning jobs for prediction, estimation and clustering.

Prediction jobs train only on earlier data and are evaluated on later data. Each job saves its
predictions and records evaluation metrics in the log and in the output table's metadata.
"""
