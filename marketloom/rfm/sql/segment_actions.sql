-- needs: segment_summary
SELECT segment, n_customers, total_monetary,
       CASE segment
           WHEN 'Champions'
               THEN 'protect via VIP program, early access to new products, loyalty rewards'
           WHEN 'Loyal' THEN 'upsell premium products, offer referral incentives'
           WHEN 'Potential Loyalist'
               THEN 'nurture with personalised offers to increase purchase frequency'
           WHEN 'At Risk' THEN 'win-back campaign — targeted discount + reactivation email (priority)'
           WHEN 'Can''t Lose Them' THEN 'urgent personal outreach, exclusive high-value retention offer'
           WHEN 'Hibernating' THEN 'low-cost ''We miss you'' email with small incentive'
           WHEN 'Lost' THEN 'minimal spend — broad reactivation only if cost-effective'
           WHEN 'Others' THEN 'investigate purchasing pattern and reclassify'
           ELSE 'monitor'
       END AS action
FROM segment_summary
