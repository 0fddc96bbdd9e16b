"""Retail business rules for the calendar, pricing, shipping deadlines and the order lifecycle."""
