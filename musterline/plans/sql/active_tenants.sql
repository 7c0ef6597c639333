-- The active tenants that have a control row.
SELECT nonprofit_id
FROM nonprofits
WHERE is_active AND nonprofit_id IN (SELECT nonprofit_id FROM nonprofit_control_segment)
