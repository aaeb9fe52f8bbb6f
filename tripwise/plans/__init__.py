"""Whole jobs. Each function takes a SparkSession and the folder holding the trip tables
(``fhv_trips``, ``fhv_trips_legacy``, ``borough_zones`` as ``<name>.parquet``) and returns one
result DataFrame. Jobs that must leave datasets behind write them under a fresh folder of the
session's shared checkpoint directory."""
