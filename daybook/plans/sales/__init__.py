"""Pipelines for sales data: one row per sale, with a product, a quantity and a unit price."""
