SELECT coalesce(sum(quantidade), 0)::BIGINT AS total FROM view_rows
