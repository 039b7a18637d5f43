-- Every required column of every feed, with its stored width or its stored range and decimal places.
WITH texts(feed, width, names) AS (VALUES
    ('Standard', 36, ['UserID', 'EventID']),
    ('Standard', 16, ['IP']),
    ('Standard', 255, ['Referrer']),
    ('Conversion', 36, ['UserID', 'ConversionID']),
    ('Conversion', 9, ['ConversionTagID']),
    ('Conversion', 5, ['OrderID']),
    ('Conversion', 15, ['IP']),
    ('Conversion', 255, ['Referrer', 'PlacementID', 'SiteID', 'CampaignID', 'AdGroupID', 'WinnerEntityID']),
    ('Conversion', 255, ['String1', 'String2', 'String3', 'String4', 'String5']),
    ('Rich', 36, ['EventID', 'UserID', 'InteractionID']),
    ('Rich', 4, ['InteractionDuration']),
    ('Rich', 55, ['VideoAssetID', 'PCP']),
    ('Rich', 11, ['PlacementID', 'SiteID', 'CampaignID', 'BrandID'])
), numbers(feed, lowest, highest, places, names) AS (VALUES
    ('Standard', -128, 127, 0, ['EventTypeID']),
    ('Standard', -8388608, 8388607, 0, ['CampaignID', 'AdvertiserID']),
    ('Standard', -2147483648, 2147483647, 0, ['SiteID', 'EntityID', 'PlacementID']),
    ('Conversion', -128, 127, 0, ['EventTypeID']),
    ('Conversion', -2147483648, 2147483647, 0, ['AdvertiserID', 'Quantity']),
    ('Conversion', -999999999999999.9999, 999999999999999.9999, 4, ['Revenue']),
    ('Rich', -128, 127, 0, ['EventTypeID']),
    ('Rich', -2147483648, 2147483647, 0, ['EntityID', 'AdvertiserID', 'AccountID'])
), times(feed, is_time, column_name) AS (VALUES
    ('Standard', true, 'EventDate'),
    ('Conversion', true, 'ConversionDate'),
    ('Rich', true, 'InteractionDate')
)
SELECT feed, unnest(names) AS column_name, width FROM texts
UNION ALL BY NAME SELECT feed, unnest(names) AS column_name, lowest, highest, places FROM numbers
UNION ALL BY NAME SELECT * FROM times
