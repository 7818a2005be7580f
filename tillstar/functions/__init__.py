"""Column expressions shared by the operators."""

from tillstar.functions import calendar, keys, money, text

__all__ = ["calendar", "keys", "money", "text"]
