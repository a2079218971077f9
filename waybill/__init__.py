"""Parcel-logistics analytics on Spark: reports, clean tables, corrective
commands and streaming state from shipment data, as DataFrame jobs."""
