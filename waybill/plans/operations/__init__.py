"""Delivery operations analytics: service flow, couriers, customers and approximate aggregates."""
