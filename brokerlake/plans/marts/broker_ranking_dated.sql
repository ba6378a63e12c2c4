-- uses: calls_in_shares
SELECT broker_id, (sum(micro_shares) // 1000000)::BIGINT AS num_of_shares,
       sum(cost)::DOUBLE AS revenue, dense_rank() OVER (ORDER BY sum(cost) DESC NULLS LAST) AS d_rank_num
FROM calls_in_shares
GROUP BY 1
