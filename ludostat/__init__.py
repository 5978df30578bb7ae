"""ludostat: a Spark batch and streaming warehouse for a game store's catalog.

It turns raw keyed-JSON catalog files, CSV exports, recorded store-API calls and live
player-count samples into a star schema with integrity checks, analytical views and
player-count analytics, all as Spark DataFrame plans.
"""
