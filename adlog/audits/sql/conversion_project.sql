-- uses: conversion_records
SELECT * EXCLUDE (pending) FROM conversion_records
