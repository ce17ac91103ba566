"""Machine learning models: segmentation, recommendation, prediction, forecasting and topics.

All are trained on the cluster with fixed seeds, using MLlib, NumPy in tasks or plain aggregations.
"""
