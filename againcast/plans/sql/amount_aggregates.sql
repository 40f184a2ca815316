-- An aggregate: the count of events e and four aggregates of their amounts.
struct_pack(
    events_count := count(*),
    amount_max := coalesce(max(e.amount), 0)::DOUBLE,
    amount_mean := coalesce(avg(e.amount), 0),
    amount_min := coalesce(min(e.amount), 0)::DOUBLE,
    amount_sum := coalesce(sum(e.amount), 0)::DOUBLE)
