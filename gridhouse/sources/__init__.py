"""Readers and writers: raw folders, stored tables, the warehouse and JDBC databases."""
