"""Business reports.

'Revenue' has three definitions, and each report states which it uses:

* item revenue: the sum of line item prices;
* cash: the sum of payments, each counted once;
* line-level payments: the fact table's ``payment_value`` summed over line items, which counts an
  order's payment once per line item. Reports that use it accept ``payment_grain='order'`` to count
  it once per order instead.

In rankings, null totals rank highest and ties are broken by ascending name or id.
"""
