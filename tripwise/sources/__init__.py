"""Readers and writers of trip data: landed monthly files of both layouts, zipped archives and the
partitioned zone datasets."""
