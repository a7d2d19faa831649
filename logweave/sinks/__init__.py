"""Delivery: text folders, JDBC tables, Kafka topics, search indexes and tables stored by hour."""
