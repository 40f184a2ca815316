-- An expression: the 14 features of row or struct f as a map.
map(map_keys({{default_features}}),
    [f.events_count, f.amount_max, f.amount_mean, f.amount_min, f.amount_sum, f.total_spend,
        f.avg_transaction_amount, f.days_since_last_purchase, f.repeat_purchase_count,
        f.purchase_count, f.view_count, f.product_view_count, f.product_purchase_count,
        f.view_to_purchase_ratio])
