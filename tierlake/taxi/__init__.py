"""Taxi trips: monthly loads, revenue and tip analyses, fare checks and a fare model."""
