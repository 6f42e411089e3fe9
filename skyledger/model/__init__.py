"""Declarative data model: tables, feeds, integrity rules and grants."""
