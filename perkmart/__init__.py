"""Spark jobs that measure how loyalty vouchers convert into sales.

Customers *redeem* points for a voucher, receive a code, and may *use* that code in a store.
``perkmart.plans.refresh`` is the daily job; the README lists everything built on top of it.
"""

__version__ = "0.1.0"
