-- uses: accepted_patches
-- A value is wrapped in a list, so that an explicit null differs from none at all.
SELECT customer_id,
       coalesce(arg_max([texts['name']], request_id) FILTER ('name' IN types), [name])[1] AS name,
       coalesce(arg_max([texts['email']], request_id) FILTER ('email' IN types), [email])[1] AS email,
       coalesce(arg_max([texts['phone']], request_id) FILTER ('phone' IN types), [phone])[1] AS phone,
       coalesce(arg_max([texts['city']], request_id) FILTER ('city' IN types), [city])[1] AS city,
       created_at, count(request_id) AS patches_applied
FROM shop_customers c LEFT JOIN accepted_patches USING (customer_id)
GROUP BY customer_id, c.name, c.email, c.phone, c.city, created_at
