SELECT province, round_even(sum(total_amount), 0)::BIGINT AS revenue FROM sales GROUP BY province
