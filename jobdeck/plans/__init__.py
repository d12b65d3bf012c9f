"""Predefined warehouse jobs. The ``jobs`` directory contains their properties files and SQL scripts."""
