"""Readers for the stored inputs and parsers for stored responses and pages."""
