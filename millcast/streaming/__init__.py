"""Streaming updates to orders, demand and forecast accuracy as order files arrive."""
