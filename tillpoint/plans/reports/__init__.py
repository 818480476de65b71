"""Reports over the cleaned sales table; each takes the cleaned DataFrame.

Revenue always means the gross ``TransactionAmount``.  Sums and means skip
NULLs, money means are rounded half-up on the exact quotient, a NULL key
is a group of its own, and text keys compare exactly (case, spaces and
Unicode form all count).
"""
