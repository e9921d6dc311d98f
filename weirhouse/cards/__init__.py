"""Debit card jobs built on three daily text feeds: orders, statuses and transactions."""
