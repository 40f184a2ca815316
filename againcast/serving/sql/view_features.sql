-- An expression: the 14 features from row v of the user view, with 0 for gaps.
map(map_keys({{default_features}}), list_transform(
    [v.events_count, v.amount_max, v.amount_mean, v.amount_min, v.amount_sum, v.total_spend,
        v.avg_transaction_amount, v.days_since_last_purchase, 0, v.purchase_count, v.view_count, 0, 0,
        v.view_to_purchase_ratio],
    lambda x: if(isfinite(x), x, 0)))
