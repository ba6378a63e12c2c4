-- uses: dim_investor
SELECT * FROM dim_investor WHERE curr_status = 'new'
