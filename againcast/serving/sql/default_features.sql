-- An expression: the features of a typical customer.
MAP {'events_count': 5::DOUBLE, 'amount_max': 250, 'amount_mean': 150, 'amount_min': 50,
    'amount_sum': 750, 'total_spend': 750, 'avg_transaction_amount': 150,
    'days_since_last_purchase': 7, 'repeat_purchase_count': 1, 'purchase_count': 3, 'view_count': 8,
    'product_view_count': 2, 'product_purchase_count': 1, 'view_to_purchase_ratio': 2.67}
